-- Access lines that are one JSON object (keys may be unquoted), typed with defaults.
WITH t AS (
  SELECT line_id, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS txt FROM access_lines
), q AS (
  SELECT *, regexp_replace(txt, '([{,])\s*([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g') AS js FROM t
), j AS (
  SELECT line_id, value, txt, js,
    CASE WHEN txt = '' THEN 'empty'
         WHEN json_valid(js) AND json_type(js::JSON) = 'OBJECT' THEN NULL
         WHEN json_valid(txt) THEN 'not_object'
         ELSE 'malformed' END AS reason
  FROM q
), rec AS (
  SELECT line_id,
    js::JSON ->> 'device' AS device, js::JSON ->> 'deviceType' AS device_type, js::JSON ->> 'os' AS os,
    js::JSON ->> 'event' AS event, js::JSON ->> 'net' AS net, js::JSON ->> 'channel' AS channel,
    js::JSON ->> 'uid' AS uid,
    coalesce(try_cast(js::JSON ->> 'nu' AS INTEGER), 0) AS nu,
    coalesce(try_cast(js::JSON ->> 'nu2' AS INTEGER), 0) AS nu2,
    js::JSON ->> 'ip' AS ip,
    coalesce(try_cast(js::JSON ->> 'time' AS BIGINT), 0) AS time_ms,
    js::JSON ->> 'version' AS version, js::JSON ->> 'province' AS province, js::JSON ->> 'city' AS city,
    CASE WHEN json_type(js::JSON -> 'product') = 'OBJECT'
         THEN {'category': js::JSON -> 'product' ->> 'category', 'name': js::JSON -> 'product' ->> 'name'}
    END AS product
  FROM j WHERE reason IS NULL
)
SELECT * FROM rec
