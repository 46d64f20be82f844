"""Red and safe zones: classifying readings, maintaining the store, and reporting time in the red zone."""
