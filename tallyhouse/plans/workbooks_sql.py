"""Reference DuckDB SQL for the workbook inventory. Workbook contents cannot be parsed in SQL."""

WORKBOOK_INVENTORY = """
SELECT path, coalesce(array_to_string(string_split(path, '/')[:-2], '/'), '') AS folder,
       string_split(path, '/')[-1] AS file_name, octet_length(content) AS n_bytes, modified_at,
       count(*) OVER (PARTITION BY folder) AS n_in_folder
FROM landing_files WHERE path ILIKE '%.xlsx' OR path ILIKE '%.xls'"""
