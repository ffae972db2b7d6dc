"""End-to-end jobs. ``run_*`` functions take ``(spark, data_dir)``, read the input tables
from ``data_dir``, write the outputs the job is responsible for under the session's
checkpoint folder, and return the result as a DataFrame."""
