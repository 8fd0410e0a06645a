"""The content model: term weights, nearest neighbours, training, validation and the weekly refresh."""
