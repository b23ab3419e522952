"""Starts Python workers that die at the end of every first attempt at a task, with all its files written."""

import os
import tempfile

from pyspark import TaskContext, daemon

original_set_task_context = TaskContext._setTaskContext


def die_after_a_first_attempt(context):
    if (
        context is None
        and (task_context := TaskContext.get())
        and task_context.attemptNumber() == 0
    ):
        tempfile.mkstemp(dir=os.environ["LOST_TASKS_DIR"])
        os._exit(1)
    original_set_task_context(context)


if __name__ == "__main__":
    TaskContext._setTaskContext = die_after_a_first_attempt
    daemon.manager()
