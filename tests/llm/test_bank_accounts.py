"""Bank accounts beside other upper-case words; the accounts are published examples, the sentences are made up."""

from __future__ import annotations

import pytest

from tablewash.llm.personal_data import redact


@pytest.mark.parametrize("account", [
    "BE68539007547034", "BE68 5390 0754 7034", "AT611904300234573201", "ES9121000418450200051332", "SE4550000000058398257466",
    "PL61109010140000071219812874", "DE89 3704 0044 0532 0130 00", "NO9386011117947", "MT84MALT011000012345MTLCAST001S"])
@pytest.mark.parametrize("after", ["", " BIC GEBABEBB", " EUR", " 12 ABCD", ", x"])
def test_accounts_are_found_whatever_follows(account, after):
    assert redact(f"IBAN {account}{after}") == f"IBAN <IBAN>{after}"
    assert redact(f"{account} {account}{after}") == f"<IBAN> <IBAN>{after}"


def test_wrong_check_digits_are_no_account():
    assert redact("IBAN BE69539007547034 BIC") == "IBAN BE69539007547034 BIC"
