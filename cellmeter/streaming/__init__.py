"""The live layer: Structured Streaming jobs and their replay over a recorded topic."""
