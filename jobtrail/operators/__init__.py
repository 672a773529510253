"""DataFrame-to-DataFrame operators of the projection, routing and outbox."""
