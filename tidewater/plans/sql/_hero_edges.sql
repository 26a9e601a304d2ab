(WITH tok AS (
   SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t FROM graph_lines),
 heads AS (
   SELECT TRY_CAST(t[1] AS BIGINT) AS src,
          list_transform(list_filter(t[2:], lambda x: regexp_full_match(x, '[+-]?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)) AS rest
   FROM tok WHERE regexp_full_match(t[1], '[+-]?[0-9]+'))
 SELECT src, unnest(CASE WHEN len(rest) = 0 THEN [NULL::BIGINT] ELSE rest END) AS dst
 FROM heads WHERE src IS NOT NULL)
