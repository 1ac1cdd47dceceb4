"""DataFrame -> DataFrame building blocks of the crawl jobs."""
