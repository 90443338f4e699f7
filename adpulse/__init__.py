"""adpulse: Spark jobs for advertising impression and click logs.

The package turns a topic of ad events into bronze, silver and gold tables
and computes delivery, quality, traffic and bot reports over them. Every
operator is a plain function over DataFrames, so batch and streaming plans
share the same code and Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
