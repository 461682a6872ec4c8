"""Machine learning models trained on sales and stock data, with holdout evaluation."""
