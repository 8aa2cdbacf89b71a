"""Readers: declared Parquet inputs, JDBC slices, delimited sheets and Excel workbooks."""
