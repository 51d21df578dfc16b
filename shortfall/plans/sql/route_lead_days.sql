-- Walks back from the wanted weekday to the first departure that arrives in time.
SELECT production_site, delivery_plant, wanted::INT AS weekday, min(back)::INT AS lead_days
FROM route_legs, range(7) AS week(wanted), range(1, 14) AS days(back)
WHERE (wanted - back + 14) % 7 = ship_day
    AND back >= if(arrival_day = ship_day, 7, (arrival_day - ship_day + 7) % 7)
GROUP BY ALL
