"""Writers for stored tables, the KPI history, the netting detail and workbooks."""
