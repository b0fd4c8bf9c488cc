-- Snapshot rows of every capture day, identical rows collapsed within each day.
SELECT DISTINCT * FROM ({{_snapshot_rows_by_day}}) r
