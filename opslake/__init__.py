"""opslake: IT-operations analytics on Spark.

Landed exports of a directory, CRM security roles, a helpdesk, monitoring,
endpoint protection, cloud licences and asset workbooks become typed
current-state tables; views, audit checks, KPIs and report datasets are built on
them as DataFrame plans, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
