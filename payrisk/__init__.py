"""payrisk: payment-risk and data-quality pipelines on Apache Spark.

Raw transaction, merchant and user feeds are cleaned, deduplicated by first
arrival, validated by named rules, split into silver tables and a quarantine,
scored for risk, published as a star schema, masked by viewer role and
reported on.  Every operator is a DataFrame -> DataFrame function, so the same
code runs as a batch recompute or inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
