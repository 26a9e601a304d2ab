-- The integer 'k' of each event's JSON properties.
SELECT event_id, event_type,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
