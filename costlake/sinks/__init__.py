"""Writers: the date-partitioned Parquet cost tables and the folder of CSV files."""
