-- Source rows strictly newer than :cdc_date, comparing the text time cut to whole
-- seconds. Text that is not a time (junk, empty, day/month/year, null) never matches.
-- :cdc_date is a bound parameter, never pasted into this text. The first two
-- conditions, on the parsed mark written out in full, are plain text comparisons a source can answer from its statistics or
-- indexes: a time after the mark is at least the mark's date as text, or starts
-- with a space.
SELECT *
FROM {source}
WHERE (dtCreatedAt >= substr(CAST(try_cast(:cdc_date AS TIMESTAMP_NTZ) AS STRING), 1, 10) OR dtCreatedAt < '0')
  AND CASE
        WHEN trim(dtCreatedAt) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?)?\\z'
        THEN try_cast(substr(replace(trim(dtCreatedAt), 'T', ' '), 1, 19) AS TIMESTAMP_NTZ)
      END > try_cast(:cdc_date AS TIMESTAMP_NTZ)
