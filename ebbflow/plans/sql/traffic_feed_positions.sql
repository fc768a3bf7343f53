-- Lines and offsets per topic partition, and where a restart resumes.
SELECT "partition", count(*) AS lines, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset
FROM traffic_lines GROUP BY "partition"
