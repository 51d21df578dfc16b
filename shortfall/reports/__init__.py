"""Reports for planners, built on the stages of the production plan."""
