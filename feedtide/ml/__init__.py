"""Models for sentiment analysis, topic modelling, user segmentation and volume forecasting."""
