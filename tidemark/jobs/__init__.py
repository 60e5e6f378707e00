"""End-to-end jobs over the landed logs.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file per log (``sensor_readings.parquet`` and so on), and returns the result
as a DataFrame.
"""
