"""The client registry: request validation, registration, profile changes and profile history."""
