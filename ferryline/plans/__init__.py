"""Named reports and jobs over a data folder.

Each function takes a session and the folder holding the tables (``<name>.parquet``)
and returns a DataFrame; the ones named after a job run it into a fresh folder under
the shared checkpoint root and return the table it wrote.
"""
