"""Hospital data pipelines built from the DataFrame operators."""
