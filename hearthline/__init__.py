"""End-to-end Spark pipeline that turns scraped property listings into validated price models and predictions."""
