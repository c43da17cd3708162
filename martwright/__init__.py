"""Order marts, reports and models for a wholesale marketplace, built on PySpark."""
