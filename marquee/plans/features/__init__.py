"""Feature engineering for catalogue text: cleaning, weighted tags and content features."""
