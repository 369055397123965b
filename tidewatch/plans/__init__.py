"""End-to-end jobs. Each takes (spark, table_root): the folder holding the landed
tables as ``<name>.parquet``. Jobs that write tables put them under the
session's checkpoint folder and return what they wrote, read back."""
