-- Project all graphs of the store as one.
source AS (SELECT DISTINCT * REPLACE ('' AS g) FROM stored)
