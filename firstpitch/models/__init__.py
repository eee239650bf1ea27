"""MLlib classifiers of scoreless first innings, their split and metrics."""
