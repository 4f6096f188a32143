"""DuckDB SQL equivalents of :mod:`spendsort.queries.files`."""

REGISTER_FILE_DATASET = """
SELECT file_path, file_id, modified_at, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
    count(*) OVER (PARTITION BY file_path) AS n_versions
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1"""

CHANGED_FILES = """
WITH listed AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY folder ORDER BY polled_at) AS poll_no FROM folder_listings)
SELECT seen.folder, seen.polled_at, seen.file_name,
    CASE WHEN earlier.file_name IS NULL THEN 'added' ELSE 'rewritten' END AS change_kind,
    seen.modified_at, seen.size_bytes
FROM listed AS seen LEFT JOIN listed AS earlier
    ON earlier.folder = seen.folder AND earlier.file_name = seen.file_name AND earlier.poll_no = seen.poll_no - 1
WHERE seen.modified_at IS DISTINCT FROM earlier.modified_at OR seen.size_bytes IS DISTINCT FROM earlier.size_bytes"""
