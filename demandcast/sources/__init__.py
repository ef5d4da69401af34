"""Source table readers and output storage that makes interrupted jobs safe to rerun."""
