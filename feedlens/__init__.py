"""feedlens: sentiment analytics over web text on Apache Spark.

The package turns RSS/Atom feed documents and crawled HTML pages into typed
DataFrames, passes on new feed entries and materially changed pages, cleans
short social-media text with native column expressions, trains a TF-IDF +
logistic-regression sentiment model with Spark ML and scores feeds in batch
or as a Structured Stream.

Layout:
    functions/  Column -> Column expressions (text cleaning, URLs, dates)
    sources/    table readers, feed and page parsing, network fetching
    operators/  DataFrame -> DataFrame building blocks (feed marks, page
                baselines, link crawl, deduplication)
    ml/         the sentiment pipeline: fit, save, load, score
    plans/      the named jobs, each a function of (spark, data_dir)
    streaming/  the streaming forms of the stateful jobs
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming"]
