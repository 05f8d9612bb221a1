"""The daily epidemic feed: its panel, star schema, analyses and models."""
