"""isobar: time series analytics for meteorological stations on Spark DataFrames.

The package turns raw station polls (an archive of tab-separated files and
the JSON feed they come from) into cleaned readings, local-calendar climate
summaries, outage fills, distribution tests and seasonal forecasts. Every
operator is a DataFrame-to-DataFrame function; fitted parameters are
DataFrames too, and nothing is collected to the Spark driver.

Layout:
    sources/    readers and writers (parquet tables, TSV archive, feed JSON)
    functions/  Column expressions (local calendar, units, normal distribution)
    operators/  DataFrame operators (cleaning, climate, series, statistics, models)
    plans/      named end-to-end jobs taking (spark, table_root)
    streaming/  Structured Streaming jobs over the landed feed
"""

__version__ = "0.1.0"
