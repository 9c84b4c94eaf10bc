SELECT topic, "partition", "offset", count(*) AS copies FROM event_records
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
