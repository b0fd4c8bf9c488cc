-- Category names with non-word characters as '_' and ASCII spaces removed.
SELECT category_id, name, replace(regexp_replace(name, '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '_', 'g'), ' ', '') AS cleaned
FROM category_names
