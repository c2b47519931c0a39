"""tallyframe: analytics and record-cleaning operators built on Spark DataFrames.

Four families of work share one style: every operator is a lazy function from
DataFrames to a DataFrame, made only of Spark's built-in expressions, so that
Catalyst can prune columns, push filters into the Parquet scan, combine
aggregates map-side and choose join strategies from measured sizes.

* ``operators.sales``      -- trends, running totals, comparisons, segments and
  the customer KPI report over a sales star schema.
* ``operators.epidemic``   -- rates, peaks and running vaccination totals over
  a daily per-location series.
* ``operators.cleaning``   -- date standardization, filling gaps from related
  rows, address splitting, recoding and de-duplication of property sales.
* ``operators.attendance`` -- absence filters, per-team HTML tables and draft
  report messages.
* ``operators.quality``    -- data-quality profiles and rule counts.
* ``plans``                -- whole jobs: read with declared schemas, run the
  operators, store or publish the results, merge batches.
* ``streaming``            -- Structured Streaming versions of the jobs that
  must keep results current while rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
