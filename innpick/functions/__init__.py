"""Row-level SQL expressions: ids, missing values and the features of a single offer."""
