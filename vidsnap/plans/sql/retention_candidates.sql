-- Objects under 'raw/' modified before 2024-09-28 00:00 UTC (30 days before 2024-10-28).
SELECT path, length, modified_at FROM storage_objects
WHERE starts_with(path, 'raw/') AND epoch_us(modified_at) < epoch_us(TIMESTAMP '2024-09-28 00:00:00')
