"""DataFrame-to-DataFrame transformations, shared by the batch jobs and the streams."""
