-- Every delivered forecast with its status.
-- uses: delivery_statuses
SELECT * EXCLUDE (sid) FROM delivery_statuses
