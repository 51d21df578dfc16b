-- builds on: order_level_kpis
SELECT * FROM order_level_kpis WHERE department = 'casework'
