"""Jobs: each function takes ``(spark, base)`` and returns the job's DataFrame.

``base`` is a folder of Parquet tables named after their contents
(``birth_records``, ``registry_pages``, ``territorial_directory``,
``socioeconomic``, ``geo_classes``, ``municipal_boundaries``).
"""
