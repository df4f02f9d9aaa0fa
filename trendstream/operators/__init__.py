"""DataFrame-to-DataFrame operators: windowed counts, country resolution, rankings and sketches."""
