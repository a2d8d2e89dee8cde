"""Makes the shared fixtures available to every test folder."""

pytest_plugins = ["tests.support.fixtures"]
