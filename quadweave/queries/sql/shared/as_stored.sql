-- Project the store as it is.
source AS (FROM stored)
