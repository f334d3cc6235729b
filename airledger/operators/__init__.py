"""DataFrame transformations. Persistent state is managed by ``airledger.jobs``."""
