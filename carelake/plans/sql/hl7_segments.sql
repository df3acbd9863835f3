-- One row per non-empty segment of each distinct message row, fields numbered as in HL7
-- (a '|' inserted as MSH-1).
WITH d AS (SELECT DISTINCT * FROM hl7_messages),
s AS (
  SELECT message_id, received_at,
         list_filter(string_split(replace(message, chr(13) || chr(10), chr(13)), chr(13)), lambda x: x <> '') AS segs
  FROM d
), e AS (SELECT message_id, received_at, segs, unnest(range(len(segs))) AS pos FROM s)
SELECT message_id, received_at, CAST(pos AS INTEGER) AS position, split_part(segs[pos + 1], '|', 1) AS segment,
       CASE WHEN split_part(segs[pos + 1], '|', 1) = 'MSH'
            THEN list_concat(['MSH', '|'], string_split(segs[pos + 1], '|')[2:])
            ELSE string_split(segs[pos + 1], '|') END AS fields
FROM e
