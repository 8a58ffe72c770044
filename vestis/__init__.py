"""vestis: customer analytics for fashion retail on Apache Spark.

From a purchase-line table and an optional product catalog, revenue labels and
customer-service contact log, vestis segments customers by recency, frequency
and spend (RFM), predicts their 12-month lifetime value, attributes the cost of
serving them, places them on a value-by-profitability map, recommends products
with profit-aware re-ranking and produces campaign target lists and reports.

Every operator is a function from DataFrames (and plain parameters) to a lazy
DataFrame, so stages compose with ``DataFrame.transform`` and Catalyst plans the
whole chain.  Package layout:

``functions``  shared column expressions, default parameters, exact ranking
``sources``    declared schemas, readers, ingest with quarantine, writers
``operators``  the analytic stages (rfm, costs, ltv, profit, targeting,
               recommendations)
``plans``      end-to-end jobs over a folder of input tables
``streaming``  Structured Streaming jobs over the purchase-line feed
"""

__version__ = "0.1.0"
