"""Customer-value analytics on purchase logs, built on PySpark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``models`` fits, applies and explains models, ``streaming`` updates
results incrementally from streams, and ``plans`` combines them into jobs over a directory of tables.
"""
