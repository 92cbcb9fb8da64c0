"""Fault injection helpers that simulate a machine failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from jobpanel.sources.folders import Folder


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_before_record(under, skip=0):
    """Inject a crash just before a commit to a folder whose path contains ``under``, and expect the job to fail.

    The data files are already written at that point. The first ``skip`` matching commits succeed.
    """
    create_record, attempts = Folder.create_record, []

    def create_record_or_crash(folder, name, record):
        if under in folder.path:
            attempts.append(name)
            if len(attempts) > skip:
                raise SimulatedCrash("stopped on purpose")
        create_record(folder, name, record)

    with mock.patch.object(
        Folder, "create_record", create_record_or_crash
    ), pytest.raises(Exception, match="on purpose"):
        yield
