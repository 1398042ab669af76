"""End-to-end jobs composed of the sources, loads and sinks from the other packages."""
