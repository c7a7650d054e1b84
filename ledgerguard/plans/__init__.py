"""Jobs bound to the billing tables.

Every public job takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its report as a DataFrame.  Jobs that also
write tables put them in a fresh folder under the session's shared work
root (``spark.checkpoint.dir``).
"""
