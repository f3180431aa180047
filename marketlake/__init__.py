"""marketlake: Spark analytics for IT job postings.

Subpackages: ``functions`` (column expressions for cleaning), ``operators``
(skill tagging, connected components), ``sources`` (inputs, feeds, bronze),
``plans`` (silver, gold, analyses, quality, lake and runnable jobs) and
``streaming`` (continuous landing and aggregates).
"""

__version__ = "0.1.0"
