-- builds on: needs_with_transit
SELECT * EXCLUDE (dispatch_date, department) FROM needs_with_transit
