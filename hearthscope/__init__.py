"""hearthscope: life-stage audience segmentation and reporting for telecom data on Spark.

Households and their member devices are assigned to life-stage segments from household size
and member age bands; the segmented audience is then enriched with Wi-Fi availability, device
age, affluence-based decision makers and dual-SIM use, and profiled per segment (carriers,
internet providers, devices, apps and geography).

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own functions,
so Catalyst prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
