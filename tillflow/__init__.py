"""tillflow: retail point-of-sale report ingestion on Spark.

Vendors send sales reports by mail. tillflow lands the attachments, finds the
table inside each CSV or workbook, conforms three report layouts to one
canonical schema, matches products by barcode and stores by code or name,
grows the product and location dimensions, and loads weekly facts. Every step
is a DataFrame -> DataFrame function, so a batch of thousands of files is one
Spark plan, and the same functions drive the Structured Streaming jobs.
"""

__version__ = "0.1.0"
