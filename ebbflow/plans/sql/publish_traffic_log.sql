-- Typed hits as seven tab-terminated fields, nulls as empty text.
SELECT hit_id,
  coalesce(site, '') || chr(9) || coalesce(country, '') || chr(9) || coalesce(level, '') || chr(9) ||
  coalesce(strftime(make_timestamp(epoch_us(hit_time)), '%Y-%m-%d %H:%M:%S'), '') || chr(9) ||
  coalesce(ip, '') || chr(9) || coalesce(domain, '') || chr(9) ||
  coalesce(CAST(traffic AS VARCHAR), '') || chr(9) AS value
FROM edge_hits
