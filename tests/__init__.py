"""Tests for the library. All mails, addresses, replies and keys are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
