"""File sources and sinks, the landing store and the bronze area."""
