-- Each band with the scores that earn it: those above `low`, up to and including `high`.
-- A null score is looked up as 0.
SELECT *
FROM (
    VALUES ('star', 20, 10000000000000), ('good', 15, 20), ('average', 10, 15),
           ('bad', -10000000000000, 10)
) AS bands(band, low, high)
