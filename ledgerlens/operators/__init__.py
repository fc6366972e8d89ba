"""Table operators: cleaning, reports, quantiles and outliers, encoding,
correlation, ordering, sampling and evaluation."""
