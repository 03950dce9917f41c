"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per raw table (``session_sources``,
``conversions``, ``session_costs``, ``attribution_customer_journey``,
``scorer_responses``).  Jobs that publish outputs write them below the shared
folder named by ``spark.checkpoint.dir``, in a fresh folder per call, and
return the published result as a DataFrame.
"""
