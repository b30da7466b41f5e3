"""Reading and writing the job's tables: Parquet inputs, the candidate history store,
exported list files, serving snapshots and relational databases over JDBC."""
