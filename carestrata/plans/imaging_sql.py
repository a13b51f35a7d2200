"""DuckDB reference queries for the image listing jobs."""

IMAGE_INDEX = """
SELECT path, parts[2] AS split, parts[3] AS class_dir, (dense_rank() OVER (ORDER BY parts[3]) - 1)::INT AS label,
       parts[-1] AS file_name, octet_length(content) AS n_bytes
FROM (SELECT *, string_split(path, '/') AS parts FROM fundus_files)
WHERE len(parts) >= 4 AND parts[1] = 'images'
  AND (parts[-1] ILIKE '%.png' OR parts[-1] ILIKE '%.jpg' OR parts[-1] ILIKE '%.jpeg')
"""

TEST_IMAGE_LIST = """
SELECT path, row_number() OVER (ORDER BY path) AS position, string_split(path, '/')[-1] AS file_name,
       octet_length(content) / 1000 AS size_kb
FROM fundus_files WHERE starts_with(path, 'images/test/') AND ends_with(path, '.png')
"""
